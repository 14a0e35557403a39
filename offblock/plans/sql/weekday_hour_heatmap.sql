SELECT *
FROM (SELECT day_of_week, printf('h%02d', dep_hour) AS cell, dep_delay
      FROM {{ingest_flight_files}} WHERE origin = 'JFK' AND dep_delayed)
PIVOT (avg(dep_delay) FOR cell IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11', 'h12',
    'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23', 'h24'))
