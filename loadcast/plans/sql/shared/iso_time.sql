CASE WHEN regexp_full_match(
         @input,
         '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
         || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
     THEN try_cast(@input[1:10] AS DATE)::TIMESTAMP
          + to_hours(coalesce(try_cast(@input[12:13] AS INT), 0))
          + to_minutes(coalesce(try_cast(@input[15:16] AS INT), 0))
          + to_seconds(CASE WHEN @input[17] = ':' THEN try_cast(@input[18:19] AS INT) ELSE 0 END)
          + to_microseconds(rpad(regexp_extract(@input, '\.(\d+)', 1), 6, '0')::INT)
          - to_minutes(coalesce(
              CASE @input[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
              * CASE WHEN @input[-3] = ':'
                     THEN try_cast(@input[-5:-4] AS INT) * 60 + try_cast(@input[-2:] AS INT) END,
              0)) END
