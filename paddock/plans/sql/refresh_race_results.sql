SELECT * FROM race_results_final
