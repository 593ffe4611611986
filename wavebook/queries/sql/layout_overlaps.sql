-- Pairs of a layout's fields that share bytes.
WITH fields AS (
    SELECT *, start_pos::BIGINT AS first_byte, start_pos::BIGINT + field_length - 1 AS last_byte
    FROM layout_entries WHERE start_pos IS NOT NULL AND field_length > 0
)
SELECT a.entry_id AS entry_a, b.entry_id AS entry_b, a.layout_id,
       a.var_name AS var_a, b.var_name AS var_b,
       least(a.last_byte, b.last_byte) - greatest(a.first_byte, b.first_byte) + 1 AS n_shared,
       CASE WHEN a.first_byte = b.first_byte AND a.last_byte = b.last_byte THEN 'same'
            WHEN a.first_byte <= b.first_byte AND a.last_byte >= b.last_byte
              OR b.first_byte <= a.first_byte AND b.last_byte >= a.last_byte THEN 'nested'
            ELSE 'clash' END AS relation
FROM fields a JOIN fields b
  ON a.layout_id = b.layout_id AND a.entry_id < b.entry_id
 AND a.first_byte <= b.last_byte AND b.first_byte <= a.last_byte
