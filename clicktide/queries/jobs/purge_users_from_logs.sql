SELECT
    result_table, row_key, purged.day IS NULL AS removed, whole.pv AS old_pv,
    whole.users AS old_users, purged.pv, purged.users
FROM job_rows AS whole
LEFT JOIN purged_job_rows AS purged USING (result_table, row_key)
