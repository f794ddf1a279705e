-- Every payment once, with the sorted reasons it is held back for; one copy of each identical group is exempt.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, payer_id, amount, currency, transaction_date, merchant,
    category, is_flagged, received_at, memo) AS copy_no
  FROM payments),
f AS (
  SELECT transaction_id, received_at, list_sort(list_filter([
    CASE WHEN copy_no > 1 THEN 'replay' END,
    CASE WHEN payer_id IS NULL THEN 'null_payer' END,
    CASE WHEN amount IS NULL OR (lower(CAST(amount AS VARCHAR)) = 'nan') OR amount < 0 THEN 'bad_amount' END,
    CASE WHEN NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(transaction_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN currency IS NULL OR currency NOT IN ('USD', 'EUR', 'GBP') THEN 'bad_currency' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM r)
SELECT transaction_id, received_at, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons
FROM f
