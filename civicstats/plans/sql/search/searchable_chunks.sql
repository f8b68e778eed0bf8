-- The current chunks whose embedding has 64 finite numbers, not all zero.
SELECT * FROM $current_chunks
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
  AND list_max([abs(x) FOR x IN embedding]) > 0
