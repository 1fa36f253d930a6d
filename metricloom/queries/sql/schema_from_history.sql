SELECT field_name, CAST(row_number() OVER (ORDER BY field_name) AS INT) AS field_pos, field_type, n_samples, n_servers,
       fits_int
FROM learned_fields
