SELECT * FROM ratings WHERE md5(userid || ':42') < '199a'
