-- Raw ad rows with their listed rate and their exact spend in dollars.
SELECT *, round(spend_usd::VARCHAR::DECIMAL(24, 6) * ifnull(listed_rate, 1)::DECIMAL(13, 6), 2)
              AS dollars
FROM (SELECT *, upper(ifnull(currency, 'USD')) AS reported_currency FROM meta_ads_daily)
NATURAL LEFT JOIN (SELECT currency AS reported_currency, usd_per_unit AS listed_rate FROM fx_rates)
