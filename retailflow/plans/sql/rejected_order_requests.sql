SELECT seq, kind, outcome AS reason FROM (${judged_order_requests}) WHERE outcome <> 'accepted'
