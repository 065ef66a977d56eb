SELECT *, predicted_demand - actual_demand AS miss FROM $predictions WHERE miss IS NOT NULL
