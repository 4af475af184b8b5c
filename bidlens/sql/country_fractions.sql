SELECT bidder_id, count_if(country = 'ng') / count(*) AS cfrac1, count_if(country = 'tr') / count(*) AS cfrac2,
       count_if(country = 'us') / count(*) AS cfrac3, count_if(country = 'id') / count(*) AS cfrac4,
       count_if(country = 'in') / count(*) AS cfrac5
FROM bids GROUP BY bidder_id
