SELECT * REPLACE (make_timestamp(epoch_us(datetime)) AS datetime) FROM weather_readings
