SELECT attribute, spelling, listings,
       first(spelling) OVER alike AS usual_spelling, first(listings) OVER alike AS usual_listings
FROM (SELECT attribute, spelling, count(*) AS listings
      FROM campaign_metadata UNPIVOT (spelling FOR attribute IN (brand, product_line, region))
      GROUP BY ALL)
WINDOW alike AS (PARTITION BY attribute, lower(trim(spelling, ' '))
                 ORDER BY listings DESC, spelling)
QUALIFY spelling != usual_spelling
