-- Russian month names as they are written after a day number.
['Января', 'Февраля', 'Марта', 'Апреля', 'Мая', 'Июня', 'Июля', 'Августа', 'Сентября', 'Октября',
 'Ноября', 'Декабря'][month(date_actual)]
