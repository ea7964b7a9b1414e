-- Summary after the trailing-window refresh.
SELECT * FROM refreshed_summary
