FROM {{current_ratings}}
