SELECT m.*
FROM effective_orgs m
ANTI JOIN exception_list x ON x.so = m.effective_so AND x.customer = m.customer
