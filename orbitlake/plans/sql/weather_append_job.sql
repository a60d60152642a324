SELECT * REPLACE (make_timestamp(epoch_us(datetime)) AS datetime),
       make_timestamp(epoch_us(datetime))::DATE AS day
FROM (FROM weather_readings UNION ALL FROM weather_batch UNION ALL FROM weather_batch)
