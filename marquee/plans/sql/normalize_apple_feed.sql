SELECT vendor_id, units, customer_price, royalty_price, sale_date, currency, country_code,
       product_type, flavor, provider, report_file, report_row
FROM sales WHERE feed = 'apple'
