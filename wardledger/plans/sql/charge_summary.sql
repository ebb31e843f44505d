-- uses: grouped_detail, account_ranking
WITH per_system AS (
    SELECT grp, billing_system, sum(amount) AS net, sum(quantity)::BIGINT AS units,
           sum(charge_count)::BIGINT AS charges,
           string_agg(procedure_code, ', ' ORDER BY amount DESC NULLS LAST, procedure_code)
               FILTER (quantity <> 0) AS listed
    FROM grouped_detail GROUP BY ALL
), sides AS (
    SELECT per_system.*,
           grp.patient_durable_key IS NOT NULL AND grp.service_department_key IS NOT NULL
               AND grp.service_provider_durable_key IS NOT NULL
               AND grp.billing_provider_durable_key IS NOT NULL AS billable,
           if(billable, account_key, NULL) AS account,
           if(billable, listed, NULL) AS codes
    FROM per_system JOIN account_ranking USING (grp, billing_system)
    WHERE account_rank = 1
)
SELECT unnest(every_group.grp),
       pb.account AS pb_account_key, pb.net AS pb_amount, pb.units AS pb_quantity,
       pb.charges AS pb_count, pb.codes AS pb_codes,
       hb.account AS hb_account_key, hb.net AS hb_amount, hb.units AS hb_quantity,
       hb.charges AS hb_count, hb.codes AS hb_codes
FROM (SELECT DISTINCT grp FROM grouped_detail) every_group
LEFT JOIN (FROM sides WHERE billing_system = 'Professional') pb ON pb.grp = every_group.grp
LEFT JOIN (FROM sides WHERE billing_system = 'Hospital') hb ON hb.grp = every_group.grp
