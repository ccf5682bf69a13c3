-- Each figure is a fraction top / bottom of its last printed digit, rounded half to even.
WITH amounts AS (
    SELECT *, [requests, tokens_in + tokens_out, tokens_in, tokens_out] AS counts,
           replace(spent::DECIMAL(38, 12)::VARCHAR, '.', '')::HUGEINT AS spent_picos,
           replace(earned::DECIMAL(38, 12)::VARCHAR, '.', '')::HUGEINT AS earned_picos,
           [least((length(abs(n)::VARCHAR) - 1) // 3, 3) FOR n IN counts] AS sizes
    FROM (${exact_projection})),
fractions AS (
    SELECT scenario_id, month, users, unnest(range(1, 8)) AS slot, unnest(sizes) AS size,
           unnest(counts || [spent_picos, earned_picos,
                             if(earned > 0, 1000 * (earned_picos - spent_picos), 0)]) AS top,
           unnest([[1, 100, 100000, 100000000][s + 1]::HUGEINT FOR s IN sizes]
                  || [10000000000, 10000000000, greatest(earned_picos, 1)]) AS bottom
    FROM amounts),
digits AS (
    SELECT *, abs(top) // bottom AS down, if(top < 0, '-', '') AS minus,
           down + (2 * (abs(top) % bottom) + down % 2 > bottom)::INT AS n
    FROM fractions),
texts AS (
    SELECT scenario_id, month, users, list(CASE
               WHEN size = 0 THEN minus || n
               WHEN size > 0 THEN minus || (n // 10) || '.' || (n % 10) || 'KMB'[size]
               WHEN slot = 7 THEN minus || (n // 10) || '.' || (n % 10) || '%'
               ELSE '$' || minus || format('{:,}.{:02d}', (n // 100)::BIGINT, (n % 100)::INT)
           END ORDER BY slot) AS shown
    FROM digits
    GROUP BY ALL)
SELECT scenario_id, month, format('{:,}', users) AS active_users, shown[1] AS monthly_requests,
       shown[2] AS total_tokens, shown[3] AS total_input_tokens, shown[4] AS total_output_tokens,
       shown[5] AS cost_usd, shown[6] AS revenue_usd, shown[7] AS gross_margin_pct
FROM texts
