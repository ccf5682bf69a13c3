SELECT * FROM (VALUES ('Free', 0, 60), ('Starter', 25, 300), ('Pro', 100, 1000),
                      ('Enterprise', 500, 5000)) AS tiers (billing_tier, price, rate_limit_rpm)
