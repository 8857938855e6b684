-- Batch of one thousand records of every processed input record.
SELECT DISTINCT job_id, record_index, CAST(record_index // 1000 AS INTEGER) AS batch_no,
       CAST(record_index - 1000 * (record_index // 1000) AS INTEGER) AS batch_offset
FROM enrichment_records
