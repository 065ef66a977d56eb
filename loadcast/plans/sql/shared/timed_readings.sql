SELECT * FROM $readings WHERE ts IS NOT NULL
