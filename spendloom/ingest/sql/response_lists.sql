-- Each distinct response with its JSON document, its envelope and its list of entries.
SELECT *,
       CASE WHEN json_valid(body) THEN body END AS document,
       json_extract(document, if(network = 'digital_turbine', '$.performance', '$.data'))
           AS envelope,
       if(network = 'digital_turbine',
          json_extract(envelope, '$[0].campaigns[*]'), json_extract(envelope, '$[*]')) AS entries
FROM (SELECT DISTINCT * FROM report_responses)
