-- Stages of the royalty run over the input tables, as common table expressions.
-- Each query file below selects from these names.
sales AS (
    SELECT 'apple' AS feed, vendor_identifier AS vendor_id, units, customer_price, royalty_price,
           CAST(download_date AS TIMESTAMP) AS sale_date, customer_currency AS currency,
           country_code, product_type_identifier AS product_type, asset_content_flavor AS flavor,
           provider, report_file, report_row
    FROM apple_feed
    UNION ALL
    SELECT 'cable', vendor_identifier, units, customer_price, royalty_price,
           CAST(download_date AS TIMESTAMP), customer_currency, country_code,
           product_type_identifier, asset_content_flavor, provider, report_file, report_row
    FROM cable_feed
    UNION ALL
    SELECT 'google', CAST(vendor_upc AS VARCHAR), CAST(1 AS DOUBLE), retail_price_usd,
           final_partner_earnings_usd, CAST(transaction_date AS TIMESTAMP), 'USD', country,
           CASE transaction_type WHEN 'VOD' THEN 'D' WHEN 'EST' THEN 'M' END, resolution,
           purchase_location, report_file, report_row
    FROM google_feed
),
clean AS (
    SELECT * FROM sales
    WHERE (royalty_price IS NULL OR royalty_price <> 0)
      AND sale_date >= TIMESTAMP '2013-01-01 00:00:00'
),
periods AS (
    SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(year(sale_date) AS INTEGER) AS year
    FROM clean
),
contract_dates AS (
    SELECT vendor_identifier AS vendor_id, region, rights_holder, title, regime, commission,
           fiscal_start AS d
    FROM title_contracts
    UNION ALL
    SELECT vendor_identifier, region, rights_holder, title, regime, commission, end_date
    FROM title_contracts
),
contract_span AS (
    SELECT vendor_id, region, rights_holder, title, regime, commission, min(d) AS lo, max(d) AS hi
    FROM contract_dates
    WHERE vendor_id IS NOT NULL AND region IS NOT NULL AND rights_holder IS NOT NULL
      AND title IS NOT NULL AND regime IS NOT NULL AND commission IS NOT NULL AND d IS NOT NULL
    GROUP BY vendor_id, region, rights_holder, title, regime, commission
),
contract_months AS (
    SELECT vendor_id, region, rights_holder, title, regime, commission, CAST(m AS DATE) AS month
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                         INTERVAL 1 MONTH)) AS m
        FROM contract_span
    )
),
located AS (
    SELECT p.*, r.region
    FROM periods p JOIN country_regions r ON p.country_code = r.country_code
),
contracted AS (
    SELECT l.*, c.title, c.rights_holder, c.regime, c.commission
    FROM located l
    JOIN contract_months c
      ON l.vendor_id = c.vendor_id AND l.region = c.region AND l.month = c.month
),
with_tax_rates AS (
    SELECT c.*, t.brasil, t.offshore
    FROM contracted c JOIN tax_regimes t ON c.regime = t.regime AND c.year = t.year
),
rates AS (
    SELECT month, customer_currency AS currency, exchange_rate AS rate FROM currency_rates
),
with_fx AS (
    SELECT w.*, r.rate
    FROM with_tax_rates w JOIN rates r ON w.currency = r.currency AND w.month = r.month
),
accrued AS (
    SELECT *, customer_price * units * rate AS customer_gross,
           royalty_price * units * rate AS net_revenue
    FROM with_fx
),
taxed AS (
    SELECT *, CASE WHEN provider IN ('NET NOW', 'GVT') THEN net_revenue * brasil
                   WHEN provider IN ('APPLE', 'Google Play', 'YouTube') THEN net_revenue * offshore
              END AS tax
    FROM accrued
),
split AS (
    SELECT *, net_revenue - tax AS after_tax, (net_revenue - tax) * commission AS fee,
           (net_revenue - tax) - (net_revenue - tax) * commission AS royalty
    FROM taxed
),
costs AS (
    SELECT CAST(date_trunc('month', entry_date) AS DATE) AS month, vendor_identifier AS vendor_id,
           title, rights_holder, region, encoding_usd AS encoding, media_usd AS media,
           encoding_usd + media_usd AS recoupable
    FROM recoup_costs
),
entries AS (
    SELECT region, rights_holder, title, month, CAST(NULL AS DOUBLE) AS recoupable, royalty
    FROM split
    UNION ALL
    SELECT region, rights_holder, title, month, recoupable, CAST(NULL AS DOUBLE) FROM costs
),
ledger AS (
    SELECT region, rights_holder, title, month,
           coalesce(sum(recoupable), 0) AS recoupable, coalesce(sum(royalty), 0) AS royalty,
           coalesce(sum(recoupable), 0) + coalesce(sum(royalty), 0) AS diff
    FROM entries
    WHERE region IS NOT NULL AND rights_holder IS NOT NULL AND title IS NOT NULL
      AND month IS NOT NULL
    GROUP BY region, rights_holder, title, month
),
balances AS (
    SELECT *, sum(diff) OVER (PARTITION BY region, rights_holder, title ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM ledger
),
payments AS (
    SELECT *, greatest(balance, 0) AS positive,
           greatest(balance, 0) - coalesce(lag(greatest(balance, 0)) OVER (
               PARTITION BY region, rights_holder, title ORDER BY month), 0) AS payment_owed
    FROM balances
),
balance_report AS (
    SELECT p.*, b.rate AS brl, m.rate AS mxn,
           CASE WHEN b.rate <> 0 THEN p.payment_owed / b.rate END AS payment_owed_brl,
           CASE WHEN m.rate <> 0 THEN p.payment_owed / m.rate END AS payment_owed_mxn
    FROM payments p
    JOIN rates b ON b.currency = 'BRL' AND b.month = p.month
    JOIN rates m ON m.currency = 'MXN' AND m.month = p.month
),
accrual AS (
    SELECT month, vendor_id, provider, country_code, title, region, rights_holder, product_type,
           flavor, sum(units) AS units, sum(customer_gross) AS customer_gross,
           sum(net_revenue) AS net_revenue, sum(tax) AS tax, sum(after_tax) AS after_tax,
           sum(fee) AS fee, sum(royalty) AS royalty
    FROM split
    WHERE month IS NOT NULL AND vendor_id IS NOT NULL AND provider IS NOT NULL
      AND country_code IS NOT NULL AND title IS NOT NULL AND region IS NOT NULL
      AND rights_holder IS NOT NULL AND product_type IS NOT NULL AND flavor IS NOT NULL
    GROUP BY month, vendor_id, provider, country_code, title, region, rights_holder,
             product_type, flavor
)
