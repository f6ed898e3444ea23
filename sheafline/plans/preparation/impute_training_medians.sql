WITH sides AS (
    SELECT *,
        if(row_number() OVER (ORDER BY draw) <= ceil(count(*) OVER () / 5), 'test', 'train')
            AS split_name
    FROM tidy
),
filled AS (
    SELECT record_id, split_name,
        coalesce(r.crop_year, m.crop_year) AS crop_year,
        coalesce(r.area, m.area) AS area,
        coalesce(r.annual_rainfall, m.annual_rainfall) AS annual_rainfall,
        coalesce(r.fertilizer, m.fertilizer) AS fertilizer,
        coalesce(r.pesticide, m.pesticide) AS pesticide,
        list_count([r.crop_year, r.area, r.annual_rainfall, r.fertilizer, r.pesticide]) AS given
    FROM sides r, (
        SELECT median(COLUMNS(['crop_year', 'area', 'annual_rainfall', 'fertilizer', 'pesticide']))
        FROM sides
        WHERE split_name = 'train'
    ) m
)
SELECT * EXCLUDE (given),
    (list_count([crop_year, area, annual_rainfall, fertilizer, pesticide]) - given)::INT
        AS filled_count
FROM filled
