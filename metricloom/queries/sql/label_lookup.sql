SELECT response_id, place AS series_pos, entry ->> '$.metric.__name__' AS metric, entry ->> '$.metric.job' AS job,
       entry ->> '$.metric.instance' AS instance, entry ->> '$.metric.team' AS team
FROM listed WHERE kind = 'range'
