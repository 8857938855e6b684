-- Every contact pushed through the default CRM mappings.
SELECT contact_id, MAP {'email': email, 'company': company, 'jobtitle': job_title, 'phone': phone} AS crm_record FROM contacts
