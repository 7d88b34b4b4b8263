SELECT * FROM s_app_reviews
