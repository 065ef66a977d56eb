CASE WHEN $number(@input) % 1 = 0 THEN try_cast($number(@input) AS INT) END
