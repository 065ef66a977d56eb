-- Since 1996, summer time lasts from the last Sunday of March to the last Sunday of October.
@input::TIMESTAMP - to_hours((
    @input > make_date(year(@input), 3, 31) - dayofweek(make_date(year(@input), 3, 31))::INT
    AND @input <= make_date(year(@input), 10, 31) - dayofweek(make_date(year(@input), 10, 31))::INT
)::INT)
