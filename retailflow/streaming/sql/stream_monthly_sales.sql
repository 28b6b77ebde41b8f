${monthly_sales}
