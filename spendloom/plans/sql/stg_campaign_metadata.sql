SELECT * FROM campaign_metadata
