-- The accepted patient rows.
-- uses: curate_patients
SELECT * EXCLUDE (zone, reject_reasons) FROM curate_patients WHERE zone = 'hot'
