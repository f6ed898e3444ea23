SELECT record_id,
    if(row_number() OVER (ORDER BY draw) <= ceil(3 * count(*) OVER () / 10), 'test', 'train')
        AS split_name
FROM tidy
