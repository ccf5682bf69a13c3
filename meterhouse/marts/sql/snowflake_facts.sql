-- Star facts of users on a known tier, with the industry of the user's company.
SELECT facts.*, companies.industry AS company_industry
FROM (${star_facts}) AS facts
JOIN (${billing_tiers}) USING (billing_tier)
JOIN (${dim_companies}) AS companies USING (company_name)
