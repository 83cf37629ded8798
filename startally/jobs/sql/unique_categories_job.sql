SELECT line AS category, row_number() OVER (ORDER BY line) AS line_no FROM category_report
