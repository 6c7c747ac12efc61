SELECT dealer_id,
       nullif(trim(regexp_replace(lower(dealer_name), ' +', ' ', 'g'), ' '), '') AS name
FROM landing
