CASE WHEN count(*) < 2 THEN NULL
     WHEN min(actual_demand) = max(actual_demand) THEN (max(abs(miss)) = 0)::DOUBLE
     ELSE 1 - avg(miss * miss) / var_pop(actual_demand) END
