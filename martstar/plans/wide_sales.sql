SELECT * FROM wide_sales
