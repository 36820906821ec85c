-- The curated exams of one delivery.
-- uses: curate_exams
SELECT * FROM curate_exams WHERE id_entidade = 'HOSPA' AND delivery = 'Exames_2'
