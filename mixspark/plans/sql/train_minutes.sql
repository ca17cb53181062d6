-- Elapsed whole minutes of each run.
SELECT run_id, start_time, end_time,
       floor((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0)::DOUBLE AS train_minutes
FROM runs
