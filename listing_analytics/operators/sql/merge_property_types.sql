-- Types whose names differ only in case, white space or Unicode form, merged into the smallest id.
WITH named AS (
    SELECT id, name, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS k FROM property_type),
merged AS (
    SELECT id, name, CASE WHEN k <> '' THEN min(id) OVER (PARTITION BY k) ELSE id END AS merged_into FROM named)
SELECT id, name, merged_into,
       CASE WHEN id = merged_into THEN 0 ELSE (SELECT count(*) FROM property p WHERE p.property_type_id = merged.id) END AS listings_moved
FROM merged
