-- Holds for deliveries whose ids all fit in 32 bits; inference gives others a wider type.
SELECT v[1] AS casts, v[2] AS crew, v[3]::INTEGER AS id FROM {{checked_records}} WHERE dataset = 'credits'
