-- The typed encounters model.
-- uses: delivered_encounters
SELECT id AS encounter_id, began AS start_timestamp, ended AS stop_timestamp, patient AS patient_id,
       organization AS organization_id, provider AS provider_id, payer AS payer_id,
       encounterclass AS encounter_class, code AS procedure_code,
       description AS procedure_description,
       as_amount(e.base_encounter_cost) AS base_encounter_cost,
       as_amount(e.total_claim_cost) AS total_claim_cost,
       as_amount(e.payer_coverage) AS payer_coverage,
       reasoncode AS reason_code, reasondescription AS reason_description
FROM delivered_encounters e
