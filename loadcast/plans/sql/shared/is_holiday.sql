(ts::DATE IN (SELECT holiday_date FROM public_holidays))::INT
