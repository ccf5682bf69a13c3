SELECT scenario_id, month, spent::DOUBLE AS cost_usd, earned::DOUBLE AS revenue_usd,
       margin AS gross_margin_pct,
       CASE WHEN earned > 0 AND spent < 0.5 * earned THEN 'high'
            WHEN earned > 0 AND spent < 0.8 * earned THEN 'medium' ELSE 'low' END AS margin_band
FROM (${exact_projection})
