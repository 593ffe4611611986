-- The interviews with a usable weight and an answer on general health.
SELECT * FROM ${answers} WHERE weight IS NOT NULL AND fair_poor IS NOT NULL
