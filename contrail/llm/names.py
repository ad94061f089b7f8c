"""Given names by gender and script, and frequent family names."""

from __future__ import annotations

_WOMEN = """
Abigail Adele Adriana Agnes Aisha Alejandra Alexandra Alexis Alice Alicia Alison Allison Amanda Amelia Amy Ana Andrea Angela Angelina Anita Ann Anna Anne
Annette Annie Antonia Ashley Astrid Audrey Aurora Ava Barbara Beatrice Beatriz Bernadette Bertha Beth Betty Beverly Bianca Birgit Bonnie Brenda Brigitte
Brittany Camila Camille Carla Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Celine Charlotte Chelsea Cheryl Chiara Chloe Christina Christine
Cindy Claire Clara Claudia Colette Connie Consuelo Crystal Cynthia Daniela Danielle Dawn Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothy
Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen Elsa Emily Emma Erica Erika Esther Eugenia Eva Eve Evelyn Fatima Fernanda Fiona
Florence Frances Francesca Franziska Gabriela Gabrielle Gertrud Giulia Gloria Greta Guadalupe Hannah Heather Heidi Heike Helen Helena Helga Hilda Ida Ines
Inga Ingrid Irene Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanette Jeanne Jennifer Jenny Jessica Joan Joanna Josefina
Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Karen Karin Katharina Katherine Kathleen Kathryn Katie Katja Kelly Kimberly Kirsten Kristen
Laura Lauren Layla Leah Lena Leonie Leticia Lillian Linda Lisa Lois Lori Louise Lucia Lucy Luisa Lydia Madeleine Madison Magdalena Manon Manuela Marcela
Margaret Margarita Margot Maria María Mariana Marie Marilyn Marina Marion Marlene Marta Martha Martina Martine Mary Matilda Maureen Megan Melanie Melissa
Mercedes Mia Michelle Mildred Miriam Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Nathalie Nicole Nina Nora Norma Olivia Pamela Patricia Paula
Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate Rita Roberta Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Sharon Sheila
Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Suzanne Sylvia Sylvie Tamara Tanja Tara Teresa Theresa Tiffany Tina Ursula
Ute Valentina Valeria Valerie Vanessa Vera Veronica Victoria Virginia Virginie Vivian Wanda Wendy Ximena Yolanda Yvette Yvonne Zoe
Faith Grace Hope Joy Lily Rose Ruby
"""
_MEN = """
Aaron Abdul Abraham Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Alfredo Ali Allen Alvaro Amir Anders Andre Andreas
Andres Andrew Andy Angelo Anthony Antoine Anton Antonio Armando Arnold Arthur Arturo Barry Bartholomew Ben Benjamin Bernard Bernd Bernhard Bjorn Bob Boris
Brandon Brian Bruce Bruno Bryan Calvin Carl Carlos Cedric Cesar Charles Chris Christoph Christophe Christopher Claude Clemens Colin Craig Curtis Dale Damien
Daniel Darren David Dennis Derek Detlef Didier Diego Dieter Dietrich Dirk Dmitri Dominic Donald Douglas Duncan Dylan Edgar Eduardo Edward Edwin Elias
Emanuel Emil Emilio Emmanuel Enrique Eric Erik Ernest Ernesto Esteban Ethan Etienne Eugene Fabian Felipe Felix Fernando Florian Francesco Francis Francisco
Franck Frank Fred Frederic Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey Georg George Georges Gerald Gerard Gerhard Gilbert Giovanni Giuseppe
Glenn Gordon Graham Greg Gregory Guido Guillaume Guillermo Gunther Gustav Gustavo Hans Harald Harold Harry Hassan Hector Heinrich Heinz Helmut Henri Henry
Herbert Hermann Horst Howard Hugh Hugo Ian Ibrahim Ignacio Isaac Ivan Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jeff Jeffrey Jeremy
Jerome Jerry Jesse Jim Joachim Joaquin Joe Joel Johann Johannes John Jonas Jonathan Jorge Jose José Josef Joseph Joshua Juan Julian Julien Julio Jürgen Justin
Karl Keith Kenneth Kevin Klaus Kurt Kyle Larry Lars Laurent Lawrence Leon Leonard Leonardo Liam Logan Lorenzo Louis Luca Lucas Luis Lukas Luke Manfred
Manuel Marc Marcel Marco Marcos Marcus Mario Markus Martin Marvin Mateo Mathieu Matteo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mike
Mohamed Mohammad Mohammed Moritz Muhammad Nathan Neil Nicholas Nick Nicolas Niels Nigel Nikolai Noah Norbert Norman Olaf Oliver Olivier Omar Oscar Otto Owen
Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Rafael Rainer Ralf Ralph Ramon Raul Raymond Rene Ricardo Richard Robert Roberto
Rodrigo Roger Roland Rolf Roman Ronald Ross Roy Rudolf Russell Ryan Salvador Sam Samuel Santiago Scott Sean Sebastian Serge Sergio Simon Stanley Stefan
Stephen Steve Steven Stuart Sven Terry Theodor Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomas Tony Travis Trevor Tyler Ulrich Uwe
Vicente Victor Vincent Vladimir Walter Wayne Werner William Wolfgang Xavier Yusuf Yves Zachary
Art Bill Christian Drew Grant Guy Mark Ray Rich Rob
"""
_WOMEN_CYRILLIC = """
Александра Алина Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета
Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга
Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
"""
_MEN_CYRILLIC = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён
Сергей Станислав Степан Тимофей Фёдор Юрий Яков Ярослав
"""
#: Given names by gender and script; none stands in two lists.
GIVEN = tuple(tuple(names.split()) for names in (_WOMEN, _MEN, _WOMEN_CYRILLIC, _MEN_CYRILLIC))

#: Given names that are ordinary words too, and only count before another capitalised word.
WORDS = frozenset("Art Bill Christian Crystal Dale Dawn Drew Eve Faith Florence Frank Gloria Grace Grant Guy Heather Hope Joy Lily Mark Max Norma Ray Rich Rob Rose Roman Ruby Victoria Virginia".split())

#: Family names that are hardly ever anything else.
FAMILY = frozenset(
    """
Adams Ahmed Alexander Allen Alvarez Anderson Andrews Armstrong Arnold Bailey Barnes Bauer Becker Bennett Bernard Bertrand Boucher Bradley Brooks Bryant Burns Campbell
Carlson Castillo Castro Chavez Clark Clarke Coleman Collins Contreras Cooper Crawford Cruz Cunningham Davies Davis Delgado Diaz Díaz Dixon Dubois
Dupont Durand Duncan Edwards Elliott Ellis Evans Ferguson Fernandez Fernández Fischer Fitzgerald Fletcher Flores Fontaine Fournier Franklin Garcia
García Gardner Garnier Gibson Girard Gomez Gómez Gonzales Gonzalez González Graham Griffin Gupta Gutierrez Gutiérrez Hamilton Hansen Hanson Harris Harrison Hartmann
Hawkins Hayes Henderson Hernandez Hernández Herrera Hoffman Hoffmann Hofmann Howard Hughes Ivanov Jackson Jacobs Jenkins Jensen Jimenez Jiménez Johnson Johnston Jones
Kelley Kennedy Khan Kowalski Krause Krüger Kumar Lambert Larsen Larson Lefebvre Lehmann Leroy Lewis Lopez López Martinez Martínez
McCarthy McDonald Medina Mendoza Meyer Miller Mitchell Montgomery Morales Moreau Moreno Morgan Morris Morrison Müller Munoz Muñoz Murphy Murray Myers Nelson Neumann
Nguyen Nichols O'Brien O'Connor O'Neill Olsen Olson Ortega Ortiz Owens Patel Patterson Perez Pérez Perkins Peters Petersen Peterson Petrov Phillips Popov Powell
Ramirez Ramírez Ramos Reyes Reynolds Richards Richardson Rivera Roberts Robertson Robinson Rodriguez Rodríguez Rogers Romero Rousseau Ruiz Sanchez Sánchez Sanders
Schmidt Schmitt Schröder Schulz Schulze Schäfer Sharma Simmons Simpson Singh Smirnov Smith Snyder Stevens Stewart Sullivan Suarez Suárez Taylor
Thompson Tucker Turner Vargas Vasquez Wagner Wallace Walker Watkins Watson Weber Werner Williams Williamson Wilson Zimmermann
Иванов Иванова Петров Петрова Сидоров Сидорова Смирнов Смирнова Кузнецов Кузнецова Попов Попова Васильев Васильева Соколов Соколова Михайлов Михайлова Новиков
Новикова Фёдоров Фёдорова Морозов Морозова Волков Волкова Лебедев Лебедева Семёнов Семёнова Егоров Егорова Павлов Павлова Козлов Козлова Степанов Степанова
""".split()
)
