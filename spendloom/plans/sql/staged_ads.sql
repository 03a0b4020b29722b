-- Both platforms' staged rows, with amounts as exact decimals.
-- uses: stg_meta_ads stg_google_ads
SELECT * REPLACE (spend_usd::DECIMAL(24, 2) AS spend_usd,
                  conversions::DECIMAL(24, 6) AS conversions,
                  conversion_value_usd::DECIMAL(24, 6) AS conversion_value_usd)
FROM (FROM stg_meta_ads UNION ALL BY NAME FROM stg_google_ads)
