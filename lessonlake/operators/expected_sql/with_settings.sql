-- The business limits as one row.
SELECT max(config_value) FILTER (WHERE config_key = 'max_rentables_per_student') AS max_rentables_per_student,
       max(config_value) FILTER (WHERE config_key = 'min_siblings_for_discount') AS min_siblings_for_discount,
       max(config_value) FILTER (WHERE config_key = 'lease_duration_months') AS lease_duration_months
FROM system_configuration
