WITH fulls AS (
    SELECT dataset_id, backup_id FROM backup_sets WHERE kind = 'full'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY to_seq DESC, backup_id DESC) = 1
), counting AS (
    SELECT * FROM fulls JOIN backup_rows USING (backup_id)
), winners AS (
    SELECT * FROM counting
    WHERE row_key IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, row_key ORDER BY seq DESC, record_id DESC
    ) = 1
)
SELECT dataset_id, row_key, payload, backup_id FROM winners WHERE op <> 'D'
