-- uses: spend_vs_store_visits
FROM spend_vs_store_visits
