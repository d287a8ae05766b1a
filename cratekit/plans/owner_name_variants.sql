-- Owner spellings whose canonical form (NFC, blanks trimmed and collapsed, lower case) has two or more spellings.
WITH p AS (
  SELECT unnest(string_split(salesowners, ',')) AS variant FROM crate_orders WHERE salesowners IS NOT NULL
), counted AS (
  SELECT variant, count(*) AS occurrences FROM p WHERE variant <> '' GROUP BY 1
), canon AS (
  SELECT lower(regexp_replace(trim(nfc_normalize(variant), ' ' || chr(9)), '[ \t]+', ' ', 'g')) AS canonical, variant, occurrences
  FROM counted
)
SELECT canonical, variant, occurrences FROM canon
QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
