-- uses: batch_faults
SELECT * FROM batch_faults
