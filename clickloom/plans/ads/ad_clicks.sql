SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, epoch_ms(numbers[1]) AS click_time,
    numbers[2] AS province_id, numbers[3] AS city_id, numbers[4] AS user_id, numbers[5] AS ad_id
FROM (
    SELECT *, try_cast(string_split(message, ' ') AS BIGINT[]) AS numbers
    FROM ad_click_log
    WHERE regexp_full_match(message, '\d{1,13}( \d{1,18}){4}')
)
