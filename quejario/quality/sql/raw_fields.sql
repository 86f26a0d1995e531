SELECT column_name, field
FROM quejas_raw UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (pos))))
