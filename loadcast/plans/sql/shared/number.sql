CASE WHEN regexp_full_match(trim(@input), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(trim(@input) AS DOUBLE))
     THEN try_cast(trim(@input) AS DOUBLE) END
