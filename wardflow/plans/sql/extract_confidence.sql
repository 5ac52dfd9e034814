SELECT reply_id, ward_id, status,
       CASE WHEN contains(lower(reply_text), 'high') THEN 'high'
            WHEN contains(lower(reply_text), 'low') THEN 'low' ELSE 'medium' END AS confidence
FROM model_replies
