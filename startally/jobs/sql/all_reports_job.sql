SELECT 'unique_categories' AS report, line FROM category_report
UNION ALL SELECT 'top_rated', line FROM top_report
UNION ALL SELECT 'top_rated_details', line FROM details_report
UNION ALL SELECT 'location_reviewers', line FROM reviewer_report
