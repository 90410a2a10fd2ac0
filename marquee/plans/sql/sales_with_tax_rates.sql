SELECT * FROM with_tax_rates
