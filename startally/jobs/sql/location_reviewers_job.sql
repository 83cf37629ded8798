SELECT user_id, stars, line FROM reviewer_report
