-- The match key of the name $1. Accents are stripped from Latin, Greek and Cyrillic letters only.
CASE WHEN strlen($1) = length($1) THEN $1 ELSE nfc_normalize(array_to_string(list_transform(
    list_transform(string_split(nfc_normalize($1), ''), lambda c: coalesce(
        MAP {'ä': 'ae', 'ö': 'oe', 'ü': 'ue', 'Ä': 'Ae', 'Ö': 'Oe', 'Ü': 'Ue', 'ß': 'ss'}[c],
        if(unicode(c) < 1155 OR unicode(c) BETWEEN 1162 AND 1327 OR unicode(c) BETWEEN 7680 AND 8191,
           strip_accents(c), c))),
    lambda c: coalesce(
        MAP {'æ': 'ae', 'þ': 'th', 'θ': 'th', 'χ': 'ch', 'ψ': 'ps', 'ж': 'zh', 'х': 'kh', 'ц': 'ts',
             'ч': 'ch', 'ш': 'sh', 'щ': 'shch', 'ю': 'iu', 'я': 'ia', 'ъ': '', 'ь': '',
             'Æ': 'Ae', 'Þ': 'Th', 'Θ': 'Th', 'Χ': 'Ch', 'Ψ': 'Ps', 'Ж': 'Zh', 'Х': 'Kh', 'Ц': 'Ts',
             'Ч': 'Ch', 'Ш': 'Sh', 'Щ': 'Shch', 'Ю': 'Iu', 'Я': 'Ia', 'Ъ': '', 'Ь': ''}[c],
        translate(c,
            'łøıαβγδεζηικλμνξοπρσςτυφωабвгдезиклмнопрстуфыэŁØΑΒΓΔΕΖΗΙΚΛΜΝΞΟΠΡΣΤΥΦΩАБВГДЕЗИКЛМНОПРСТУФЫЭ',
            'loiabgdeziiklmnxoprsstyfoabvgdeziklmnoprstufyeLOABGDEZIIKLMNXOPRSTYFOABVGDEZIKLMNOPRSTUFYE'
        ))), '')) END
