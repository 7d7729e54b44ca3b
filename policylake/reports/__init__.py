"""Business reports: the eight published KPIs, and analyses of premiums, claims and customers."""
