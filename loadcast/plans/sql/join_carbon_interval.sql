SELECT * FROM $covering_carbon
