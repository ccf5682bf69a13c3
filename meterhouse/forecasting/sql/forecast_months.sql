-- The twelve months as one list, with user growth as the exact fraction grown / base.
SELECT list({'month': m::INT, 'grown': (21 ** (m - 1))::HUGEINT, 'base': (20 ** (m - 1))::HUGEINT,
             'overhead_factor': [1.000, 1.100, 1.210, 1.331][1 + (m - 1) // 3]})
FROM range(1, 13) AS months (m)
