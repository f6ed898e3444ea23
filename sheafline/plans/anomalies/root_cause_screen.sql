WITH diagnosed AS (
    SELECT record_id, [
        if(fertilizer_per_ha > 600, 'Extreme Fertilizer Over-Application', NULL),
        if(fertilizer_per_ha < 5 AND area > 50, 'Severe Nutrient Deprivation', NULL),
        if(pesticide_per_ha > 10, 'Pesticide Toxicity Hazard', NULL),
        if(annual_rainfall < 400, 'Catastrophic Drought Stress', NULL),
        if(annual_rainfall > 3500, 'Extreme Flood / Waterlogging', NULL),
        if(crop_yield > 150, 'Suspicious Yield Outlier (Reporting Error)', NULL),
        if(crop_yield <= 0.05, 'Total Crop Failure', NULL)
    ] AS reasons
    FROM tidy
)
SELECT record_id, array_to_string(reasons, ' & ') AS root_cause,
    list_count(reasons)::INT AS reason_count
FROM diagnosed
WHERE reason_count > 0
