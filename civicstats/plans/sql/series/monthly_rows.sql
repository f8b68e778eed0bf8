-- The typed rows with a well-formed year and month.
SELECT * FROM $typed_rows WHERE has_year AND has_month
