WITH filled AS (
    SELECT reading_id, series_id,
        coalesce(
            COLUMNS('^(nd|tsd|england_wales_demand|.*_generation)'),
            median(COLUMNS('^(nd|tsd|england_wales_demand|.*_generation)'))
                OVER (PARTITION BY series_id)
        ) AS "\0",
        list_count([r.nd, r.tsd, r.england_wales_demand, r.wind_generation, r.solar_generation])
            AS known
    FROM $readings r
)
SELECT * EXCLUDE (known),
    list_count([nd, tsd, england_wales_demand, wind_generation, solar_generation]) - known
        AS filled_count
FROM filled
